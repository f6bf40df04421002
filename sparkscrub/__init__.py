"""sparkscrub: automatic data preparation on Apache Spark.

Give it a dirty table and it returns a clean one: columns are profiled in a few
wide aggregates, a small recipe is fitted from those statistics, and the recipe is
applied as plain projections that Catalyst can prune, push down and code-generate.

Layers:

* ``sparkscrub.functions`` - pure ``Column -> Column`` cleaning rules.
* ``sparkscrub.operators`` - DataFrame in, DataFrame out (profiles, casts, text,
  dates, skew, imputation, encoding, numbering, spelling).
* ``sparkscrub.sources`` - reading and writing tables.
* ``sparkscrub.plans`` - fitted recipes as ``pyspark.ml`` estimators and models.
* ``sparkscrub.streaming`` - the same treatments on Structured Streaming.
* ``sparkscrub.jobs`` - ready-made jobs over the example tables.
"""

__version__ = "0.1.0"
