"""Writers for comparison output: JSON samples, the text report and the published diff."""
