"""Text mining on Spark DataFrames.

Raw text tables go in; one-token-per-row tables, counts, weights, sentiment
scores, word graphs and sparse matrices come out.  Every operator is a plain
function from DataFrame to DataFrame, so pipelines compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.

Sub-packages:

* ``functions`` - column expressions: token patterns, text cleaning, parsing, statistics.
* ``sources``   - readers for the raw tables, lexicons, stop lists and CSV exports.
* ``operators`` - the text operators (tokens, positions, frequencies, sentiment, pairs, graphs, matrices).
* ``plans``     - ready-made analyses over the raw tables, one function per analysis.
* ``streaming`` - incremental versions of two analyses on Structured Streaming.
"""

__version__ = "0.1.0"
