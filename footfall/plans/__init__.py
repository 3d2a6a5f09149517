"""Named jobs: each reads the system's tables under a root folder and returns a DataFrame."""
