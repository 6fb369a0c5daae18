"""Machine learning models. Each trains on the corpus and returns predictions."""

# The last year of training data for predictive models, and the forecast horizon in years.
CUTOFF_YEAR = 2015
HORIZON_YEARS = 5
