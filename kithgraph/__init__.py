"""Social-graph analytics on PySpark: mutual friends, friend ages, and supporting jobs."""

import sys

from pyspark import cloudpickle

from kithgraph.api import (
    mutual_friend_details,
    mutual_friends,
    top_min_friend_age,
    top_mutual_pairs,
    youngest_friends,
)
from kithgraph.dataset import Dataset
from kithgraph.operators.network import Network
from kithgraph.session import build_session
from kithgraph.sources.export import read_adjacency, read_profiles

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Dataset",
    "Network",
    "build_session",
    "mutual_friend_details",
    "mutual_friends",
    "read_adjacency",
    "read_profiles",
    "top_min_friend_age",
    "top_mutual_pairs",
    "youngest_friends",
]
