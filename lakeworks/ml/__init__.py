"""MLlib pipelines: feature indexing and assembly, classifiers, regression, recommendation,
clustering, tuning, evaluation as Spark aggregates, model storage and request scoring."""
