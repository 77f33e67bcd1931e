"""DataFrame -> DataFrame transformations: cleaning, roll-ups, joins, reports, models."""
