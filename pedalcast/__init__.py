"""pedalcast: demand forecasting for bike rentals on Spark.

Three jobs share one feature definition and one saved model:

* train (``pedalcast.plans.train``): labelled history -> usable records ->
  keyed 70/30 split -> gradient-boosted trees -> held-out RMSE -> saved model;
* batch score (``pedalcast.plans.batch``): forecast requests -> saved model ->
  predictions as CSV, with unscorable requests set aside;
* stream score (``pedalcast.streaming``): files landing in a folder -> parsed
  lines -> saved (or newest published) model -> a predictions table.
"""

__version__ = "0.1.0"
