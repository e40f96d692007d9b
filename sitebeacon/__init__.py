"""Clinical-trial operations reporting on Spark: site detail, project health KPIs and related analyses."""

__version__ = "0.1.0"
