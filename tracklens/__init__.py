"""tracklens: audio features and content-based track recommendation on Spark.

The package is a set of plain functions from DataFrame to DataFrame:

* ``sources``   - reading and writing the corpus, feature documents and tables
* ``functions`` - column expressions (paths, tags, labels, vector maths)
* ``operators`` - the data operations: audio decoding and features, frame
  statistics, feature vectors, catalog views, neighbour search, the model
* ``plans``     - runnable jobs that read a folder of tables and return a result
* ``streaming`` - the play stream and the recommendations it drives
"""

__version__ = "0.1.0"
