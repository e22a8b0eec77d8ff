"""reelrank: a collaborative-filtering toolkit built on Spark DataFrames.

From a log of user-film ratings it validates and profiles the data, makes a
reproducible per-user train/test split, trains and tunes ALS factor models,
finds cosine nearest neighbours between users, predicts ratings, recommends
unseen films, and reports per-user and overall errors for comparing models.
Every step is a DataFrame-to-DataFrame function, so Spark plans, partitions
and shuffles the work.
"""

from reelrank.session import build_session, run_folder, shared_folder

__all__ = ["build_session", "run_folder", "shared_folder"]
