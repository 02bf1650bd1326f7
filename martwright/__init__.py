"""ELT on Spark for CRM deals and a product catalog: from raw extracts to tested marts."""

__version__ = "0.1.0"
