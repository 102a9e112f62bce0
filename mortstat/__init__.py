"""Mortality cohort reporting on Spark.

Classifies death certificates into ICD-10 cause cohorts, filters them by
period, place of death, sex and age, spreads their causes into report
columns, attaches the facility, clinic and addresses valid at the time of
death, and exports line lists partitioned by cohort. Every step is a
``DataFrame -> DataFrame`` operator built from Spark's own functions, so a
whole batch of reports runs as one distributed plan.
"""

__version__ = "0.1.0"
