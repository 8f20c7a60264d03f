"""Revenue, demand and route reports built on the star schema."""
