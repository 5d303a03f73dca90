"""mailsift: email categorisation jobs on Apache Spark.

The package loads mail from archive records and exported thread documents,
keeps one email table keyed by thread id, labels mail with an external
labelling model, trains a TF-IDF + random-forest classifier, overrides its
predictions with sender rules, mines readable sender and keyword rules, and
writes label changes back to a mailbox snapshot.  Every job is a
DataFrame-in, DataFrame-out function; nothing row-level is collected to the
Spark driver.
"""

__version__ = "0.1.0"
