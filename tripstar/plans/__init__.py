"""Monthly load steps and the pipelines composed from them."""
