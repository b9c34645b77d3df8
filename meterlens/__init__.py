"""meterlens: electricity-theft detection from smart-meter readings on Spark.

Readings become validated 24-hour load profiles; tampering patterns turn
genuine days into labelled theft samples; each meter's days are clustered;
detectors are trained per meter, per cluster or across the fleet; results are
rolled up into accuracy, AUROC and AUPRC reports. Every step is a DataFrame
operator in which the meter is a grouping key, so one Spark job serves the
whole fleet.
"""

__version__ = "0.1.0"
