"""Match analytics on Spark.

Loads landed football season results, cleans them into one typed row per
match, derives time-ordered team features (Elo ratings, rolling and
exponentially weighted form, streaks, head-to-head records, opponent tiers,
draw tendencies), trains and combines home/draw/away classifiers,
and scores whole tables of fixtures.  Operators are functions over DataFrames.
"""

__version__ = "0.1.0"
