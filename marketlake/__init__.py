"""marketlake: a Spark-native equity-market data lake.

Raw CSV feeds of daily bars, benchmark levels, company profiles, employer reviews,
ESG risk scores, packed price documents and news headlines are loaded as text
(``sources``), cleaned into star schemas (``plans.silver``), and turned into
analytic views and report pages (``plans.views``, ``plans.reports``) with
DataFrame and Spark SQL operations only.  Scalar parsing and decision rules live
in ``functions``; reusable frame operators in ``operators``; the live headline
sentiment job in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
