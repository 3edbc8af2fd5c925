"""stockpulse: retail sales and stock analytics on Apache Spark.

The package turns raw broker messages (sales, stock movements, stock level
snapshots, price changes) and a warehouse star schema (``dim_store``,
``dim_product``, ``fact_sales``, ``fact_inventory``, ``fact_ml_predictions``,
``model_registry``, ``job_runs``, ``user_scopes``) into KPIs, alerts, window
metrics, quality checks and demand models.

Layout:

* ``sources``   - readers for the warehouse tables and the message envelope,
                  plus sinks (keyed upsert logs, failover writers, JSON reports).
* ``functions`` - column-level helpers (typed JSON field access, ratios, ranks).
* ``operators`` - DataFrame -> DataFrame building blocks: parsing, alerts,
                  window metrics, KPIs, views, dashboard measures, quality checks,
                  features and models.
* ``plans``     - whole jobs that compose operators and write their results.
* ``streaming`` - Structured Streaming pipelines over the same operators.
"""

__version__ = "0.1.0"
