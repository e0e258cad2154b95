"""brokerlens: sales-performance analytics for an insurer's broker network, on Spark.

The package turns the monthly and daily facts of a broker network (premium,
quotes, renewals, budget, hierarchy snapshots, proposal snapshots, an alert
outbox) into the marts and reports a commercial team runs every day:

* ``plans.attainment`` and ``plans.targets``: monthly budget attainment per
  broker, line and sector, six comparison periods and paced sales targets.
* ``plans.scorecard``: life-product portfolio scorecard per broker group.
* ``plans.alerts``: the daily "brokers stopped quoting" alert and its outbox.
* ``plans.proposals``: month-end proposal list with rejections merged in.
* ``plans.calendar``: reporting dates and business-day counts.
* ``plans.hierarchy``, ``plans.quality``, ``plans.reports``, ``plans.approx``,
  ``plans.models``: dimensions, data-quality audits, reports, sketches and
  learned projections over the same tables.
* ``streaming``: incremental versions of the daily-quote and proposal feeds.

Every job is a function from DataFrames (or a table folder) and explicit run
parameters to a DataFrame; writers live in ``sinks``.
"""

__all__ = ["defaults"]
