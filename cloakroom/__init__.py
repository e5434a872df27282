"""Identity resolution and pseudonymization of patient records on Spark.

Each name and date of birth is mapped to a stable, pseudonymous patient ID. Analysts see the ID
instead of the identifying fields.
"""

__version__ = "0.1.0"
