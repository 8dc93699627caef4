"""Regional electricity reporting on Spark.

Computes monthly consumption and rooftop-solar export per council area, postcode or any other polygon
layer from billing lines, interval readings, versioned meter records and boundary polygons.
"""

from wattshed.period import REPORTING_YEAR, Period

__all__ = ["REPORTING_YEAR", "Period"]
