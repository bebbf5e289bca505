"""End-to-end jobs over an article data folder.

Each public job takes ``(spark, data_dir)`` -- ``data_dir`` holds the
``news_articles``, ``incoming_articles``, ``stop_terms`` and ``run_configs``
tables -- and returns a DataFrame.  Jobs share fitted state through
:class:`slant.plans.workflow.ArticleWorkflow`.
"""
