"""The campaign report and its pipeline steps, each of which can be run independently."""
