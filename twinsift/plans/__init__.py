"""Multi-step jobs that read folders or persist state: collection runs, repairs, histories and trends."""
