"""Column functions: time arithmetic, Java-compatible strings, JSON point parsing."""
