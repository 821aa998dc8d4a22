"""fieldkit: Spark DataFrame operators for message triage and county health studies.

Two families of jobs live here:

* triage: decode packed label strings, clean and deduplicate messages, build
  TF-IDF features, train and apply one random forest per label, and report
  per-label quality;
* health: align county case counts on days since the first case, turn them into
  per-million rates, join them to population-weighted city health measures, and
  profile and regress the resulting study table.

Every operator takes and returns Spark DataFrames; the query functions in
:mod:`fieldkit.plans` wire them to stored tables.
"""

__version__ = "0.1.0"
