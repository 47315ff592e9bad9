"""Business reports built on the star schema and the silver tables."""
