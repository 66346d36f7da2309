"""learnlake: learning-platform analytics and table maintenance on Spark.

The library computes XP leaderboards, dashboards, course progress, coursework
boards, rosters, notification feeds and certificate checks for every student
in one job, and applies signups, submissions, grades, payments and check-ins
from a raw request log as validated batches or streams.

Every operator is a function from DataFrames to DataFrames.  Jobs that change
tables return new DataFrames (and can write them); nothing is updated in place.
"""

DEFAULT_AS_OF = "2025-11-01 00:00:00"
