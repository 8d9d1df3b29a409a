"""Retention risk scoring and support tiering on Spark.

Builds point-in-time feature tables from student enrolment, test, registration,
aid and service-indicator records, trains and compares classifiers with Spark
MLlib, ranks scores within colleges, assigns support tiers from a policy table,
publishes them with dated snapshots, and back-tests stored scores against the
enrolment that actually followed.
"""

__version__ = "0.1.0"
