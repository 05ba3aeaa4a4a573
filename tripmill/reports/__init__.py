"""Business reports on curated trips."""
