"""Silver to gold: compute review feature families and combine them into a wide table."""
