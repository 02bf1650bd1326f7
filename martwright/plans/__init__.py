"""Models, jobs and reports, grouped by domain.

Each module defines DataFrame transformations, followed by the predefined queries that apply
them to a directory of raw tables. These queries are listed in ``martwright.queries``.
"""
