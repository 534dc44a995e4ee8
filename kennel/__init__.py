"""kennel: a Spark-native sales warehouse for a pet-shop retailer.

Staged sale lines become a star schema (five dimensions and a fact table with
dense surrogate keys), and the star feeds six reporting marts and the reports
read from them.  Every step is a DataFrame transformation that Catalyst plans;
I/O happens only at the edges (``kennel.sources``).
"""

__version__ = "0.1.0"
