"""tagstream: trending-hashtag analytics on Spark.

Posts arrive as a landed status feed or as wire records on message topics. The
library turns them into typed post and hashtag tables, sets malformed records
aside, and answers the trend questions (top hashtags, active users, volume over
time, latest posts) both as batch DataFrame jobs and as Structured Streaming
queries.
"""

__version__ = "0.1.0"
