"""ingestkit: web-ingestion jobs on Spark.

Turns landed source payloads (JSON APIs, RSS and Atom feeds), fetched pages and stored language-model
replies into clean tables of companies, products, research papers, job postings and news, keeping only
fresh and unseen records across runs and resolving company names against a canonical list.
"""

from ingestkit.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
