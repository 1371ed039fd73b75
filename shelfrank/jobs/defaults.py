"""Default parameters for jobs and named queries."""

from shelfrank.models.objectives import ScaledConfidence
from shelfrank.operators.events import DateRange
from shelfrank.sources.stored_models import RANKING_FACTORS

# Training window for the clickstream models.
TRAINING_DATE_RANGE = DateRange("2015-5-3", "2015-5-18")

# Holdout fractions for preferences, ratings treated as implicit feedback, and explicit ratings, respectively.
HOLDOUT_FRACTION = 0.2
IMPLICIT_TEST_FRACTION = 0.2
RATING_TEST_FRACTION = 0.3

# Larger, more strongly regularised model for short top-k recommendation lists.
PRECISION_MODEL = ScaledConfidence(factors=50, iterations=10, regularisation=1.0)
# Hyperparameters for refreshing the stored ranking model.
REFRESH_MODEL = ScaledConfidence(
    factors=RANKING_FACTORS, iterations=5, double_precision=True
)
