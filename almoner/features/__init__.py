"""Feature engineering: aggregate payments and solicitations into one feature row per contact."""
