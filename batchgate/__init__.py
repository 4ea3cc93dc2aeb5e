"""batchgate: validated batch ingestion, id reconciliation and look-alike
character audits for gene-expression results, as PySpark DataFrame jobs.

* ``batchgate.sources``   -- reading the batch and store tables, batch folders
  on disk, and the partitioned store that ingests publish into.
* ``batchgate.functions`` -- column rules: null tokens, numbers, dates, match
  keys, code point listings.
* ``batchgate.operators`` -- DataFrame operators: staging, the checks, verdicts,
  diagnosis, audits, pre-flight reports.
* ``batchgate.plans``     -- runnable jobs over a folder of tables, and the ingest.
* ``batchgate.streaming`` -- the same judgements as the batch tables stream in.
"""

__version__ = "0.1.0"
