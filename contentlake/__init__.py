"""contentlake: Spark jobs for content analytics.

Three workloads share one package:

* trending - landed per-country video trending CSV lines and category JSON files are
  typed, enriched, cleaned and ranked; reports answer which categories and videos win
  each country's trending days.
* news - landed news-feed responses and fetched article pages are normalised,
  enriched with page metadata, exported, cleaned and summarised.
* corpus - landed PDF page texts become a document corpus that is profiled (word
  statistics, histograms, densities), cleaned and lemmatised, and modelled (topics,
  TF-IDF, k-means clusters).

Every operator is a function from DataFrames to a DataFrame; nothing is collected to
the driver except bounded results (model vocabularies, a handful of statistics).
"""

__version__ = "0.1.0"
