"""tessera: prepare, classify, cluster and evaluate tabular records on Spark.

The library turns raw delimited lines or typed record tables into labelled
feature vectors, fits linear SVM, logistic regression, decision tree and
k-means models, scores records with fitted or given models and reports
evaluation metrics. Every step is a DataFrame transformation, so the work is
partitioned and shuffled by Spark; only model-sized values (weights, centres,
tree nodes, metrics) ever reach the Spark driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send the library's functions to Python workers by value.

    Functions used inside ``mapInPandas`` and ``applyInPandas`` are pickled
    with the task. Registering the package makes cloudpickle embed their code,
    so executors need no installed copy of the library.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
