"""DataFrame operators: cleaning, timelines, ratings, statistics, features, models, scoring."""
