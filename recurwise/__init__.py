"""recurwise: recurring-revenue analytics on Spark.

From a subscription business's users, subscriptions, payments, price list,
cancellation requests and card-processor outcomes, recurwise builds a star
schema and revenue, churn, country and cohort marts, answers the standard
revenue and churn reports, corrects early-churn rates for immature cohorts,
runs billing and data-quality jobs, and keeps marts current from streams.

Every job is a DataFrame-to-DataFrame function; Catalyst plans the work and
Spark partitions it, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
