"""Query plans: each function takes a session and the folder holding the
project's tables and returns the DataFrame of one report or job."""
