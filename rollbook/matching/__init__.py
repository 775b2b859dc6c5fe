"""Link records and users with missing, incorrect or insufficient ids, and impute missing values."""
