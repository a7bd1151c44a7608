"""Business reports built on the star schema."""
