"""donorlens: campaign-finance and voter-file analytics on Apache Spark.

Links contribution filings to registered voters through name-and-address
match keys, builds donor profiles (giving by party, office and election
cycle), labels occupations with ordered rules, assigns candidacies to
elections and produces labelled model tables, dashboard extracts and
linkage-quality reports.  Every job is a composition of DataFrame
transformations, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
