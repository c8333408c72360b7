"""Reproducible train/validation/test splits, cross-validation folds and
client exports for federated-learning experiments, built on Spark DataFrames.

Sub-packages:

* ``functions``  -- column expressions (lenient number parsing, exact percentages, seeded hashing).
* ``sources``    -- table readers, delimited-text round trips and the client export layout.
* ``operators``  -- DataFrame -> DataFrame steps: ranking, quotas, splits, folds, client
                    rotation, feature preparation, reports and audits.
* ``plans``      -- dataset specifications and the whole jobs built from the operators.
* ``streaming``  -- Structured Streaming versions of the cleaning and counting steps.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
