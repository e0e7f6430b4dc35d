"""Buyer segmentation on Spark.

Rolls property transactions up to buyers, cleans and encodes them, clusters
them with k-means and Ward linkage, scores cluster quality, projects them with
PCA and produces named segment profiles and dashboard reports, all as
DataFrame operators.
"""

__version__ = "0.1.0"
