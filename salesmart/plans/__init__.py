"""The warehouse jobs, from raw files through bronze and silver to the star schema."""
