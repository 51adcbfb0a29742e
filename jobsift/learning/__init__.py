"""Models that impute missing values in job postings and improve search.

Training and scoring run on Spark. Only a model's fixed-size set of parameters is ever collected to
the driver. Training is deterministic: the same input always produces the same model.
"""
