"""Column functions and parameter helpers shared by the jobs."""
