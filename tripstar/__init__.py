"""A star-schema warehouse of taxi trips, loaded, validated and analysed with PySpark."""
