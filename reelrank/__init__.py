"""Content-based movie ranking on Spark, for every user at once.

Viewing histories become per-user affinity profiles over genres, leads and
directors; candidate movies are scored against a profile and ranked; each
user's latest ranking is kept in a keyed store.  Everything runs as Spark
DataFrame jobs, in batch (``reelrank.plans.jobs``) and in Structured
Streaming (``reelrank.plans.streams``).
"""
