"""bookguard: Spark-native fraud analytics for hotel booking and payment data.

The package turns raw booking events, payments, logins, ledger lines and
confirmed fraud reports into a labelled, point-in-time feature table, then
profiles it and trains, tunes and evaluates class-weighted classifiers with
Spark MLlib.  Every operator is a ``DataFrame -> DataFrame`` function built on
Spark SQL expressions, so Catalyst plans it and the work runs on executors.
"""

__version__ = "0.1.0"
