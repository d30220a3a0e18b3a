"""Business constants of the payment-scoring job.

Every value here is a default; the operators take each one as a keyword argument.
"""

# Home country of the bank: any other merchant country counts as foreign.
HOME_COUNTRY = "DE"

# Hours of day that count as night (5 and 22 do not).
NIGHT_HOURS = (0, 1, 2, 3, 4, 23)

# Merchant categories that count as high-risk.
UNUSUAL_CATEGORIES = ("luxury_goods", "cash_withdrawal", "unknown_merchant", "electronics")

# Quantile of all amounts above which an amount counts as unusually high.
HIGH_AMOUNT_QUANTILE = 0.97

# Explanation texts, in output order, their separator and the fallback text.
REASON_HIGH_AMOUNT = "unusually high amount"
REASON_NIGHT = "transaction at uncommon hour"
REASON_FOREIGN = "foreign country transaction"
REASON_CATEGORY = "unusual merchant category"
REASON_SEPARATOR = "; "
REASON_FALLBACK = "unusual combination of transaction features"

# Phrases the consistency check looks for, one per feature flag (night, foreign, category).
PHRASE_NIGHT = "uncommon hour"
PHRASE_FOREIGN = "foreign country"
PHRASE_CATEGORY = "unusual merchant category"

# Plausible amount range: above 0 and at most 100000 euros.
MAX_VALID_AMOUNT = 100000
# Valid hours of day.
MIN_HOUR, MAX_HOUR = 0, 23

# A payment is a spike when it is above this multiple of its customer's mean amount.
SPIKE_MULTIPLIER = 3

# Isolation forest defaults: trees, rows per tree, share flagged, seed.
N_TREES = 200
MAX_SAMPLE_SIZE = 256
CONTAMINATION = 0.03
SEED = 42

# Model inputs, in the order the forest sees them.
FEATURE_ORDER = (
    "amount_log",
    "transaction_hour",
    "is_night_transaction",
    "is_foreign_country",
    "is_unusual_category",
)

# Class labels of the classification report.
LABEL_NORMAL = "normal"
LABEL_ANOMALY = "synthetic_anomaly"

# Labels of the score-against-amount view.
CLASS_ANOMALY = "Model: anomaly"
CLASS_NORMAL = "Model: normal"

# Report sizes.
TOP_ANOMALIES_K = 25
RUN_PREVIEW_K = 10
TOP_CUSTOMERS_K = 10
TOP_ANOMALY_CUSTOMERS_K = 20
TOP_SPIKES_K = 20
HIGHEST_SCORES_K = 20

# Histogram bins per predicted class.
HISTOGRAM_BINS = 40
