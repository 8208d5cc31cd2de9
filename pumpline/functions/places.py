"""Geography: departments from postal codes and great-circle distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dep_code(cp) -> Column:
    """Department of a postal code: its first two characters, except that
    Corsica ('20') splits into '2A' below '20200' and '2B' from it."""
    cp = _col(cp)
    head = F.substring(cp, 1, 2)
    return (F.when(head == "20", F.when(cp < F.lit("20200"), F.lit("2A")).otherwise(F.lit("2B")))
            .otherwise(head))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def grid_row(lat, cell_km: float) -> Column:
    """Latitude band of height ``cell_km``."""
    return F.floor((_col(lat) + F.lit(90.0)) * F.lit(KM_PER_DEGREE / cell_km)).cast("bigint")


def _band_cells(row: Column, cell_km: float) -> Column:
    """Number of longitude cells of a band, so that every cell is at least
    ``cell_km`` wide even at the band's poleward edge."""
    h = cell_km / KM_PER_DEGREE
    lo = row.cast("double") * F.lit(h) - F.lit(90.0)
    edge = F.greatest(F.abs(lo), F.abs(lo + F.lit(h)))
    width_km = F.lit(360.0 * KM_PER_DEGREE) * F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.greatest(F.lit(1), F.floor(width_km / F.lit(cell_km))).cast("bigint")


def grid_col(lat, lon, cell_km: float) -> Column:
    row = grid_row(lat, cell_km)
    n = _band_cells(row, cell_km)
    return F.pmod(F.floor((_col(lon) + F.lit(180.0)) / F.lit(360.0) * n).cast("bigint"), n)


def grid_cell(lat, lon, cell_km: float) -> Column:
    """Home cell of a point on a grid whose cells are at least ``cell_km`` on a side."""
    return F.struct(grid_row(lat, cell_km).alias("row"), grid_col(lat, lon, cell_km).alias("col"))


def grid_neighbours(lat, lon, cell_km: float) -> Column:
    """Every cell that may hold a point within ``cell_km`` of (lat, lon).

    Bands are ``cell_km`` high, so only the three bands around the point can
    qualify.  In each band the longitude window is widened for the band's
    poleward edge and wraps around the antimeridian; the exact distance
    filter runs after the equi-join on cells.
    """
    lat, lon = _col(lat), _col(lon)
    h = cell_km / KM_PER_DEGREE
    home = grid_row(lat, cell_km)
    # Longitude half-width of a cell_km radius at the most poleward latitude reached.
    reach = F.least(F.abs(lat) + F.lit(h), F.lit(90.0))
    cosr = F.cos(F.radians(reach))
    half = F.when(cosr < F.lit(1e-9), F.lit(180.0)).otherwise(
        F.least(F.lit(180.0), F.degrees(F.lit(cell_km / EARTH_RADIUS_KM) / cosr)))

    def band(offset: int) -> Column:
        r = home + F.lit(offset)
        n = _band_cells(r, cell_km)
        first = F.floor((lon - half + F.lit(180.0)) / F.lit(360.0) * n).cast("bigint")
        last = F.floor((lon + half + F.lit(180.0)) / F.lit(360.0) * n).cast("bigint")
        last = F.least(last, first + n - F.lit(1))
        cols = F.transform(F.sequence(first, last), lambda k: F.pmod(k, n))
        return F.transform(F.array_distinct(cols), lambda k: F.struct(r.alias("row"), k.alias("col")))

    return F.array_distinct(F.concat(band(-1), band(0), band(1)))


def _fine_band_cells(row: Column, side_km: float) -> Column:
    """Longitude cells of a band so that no cell is wider than ``side_km``,
    measured at the band's equatorward (widest) edge."""
    h = side_km / KM_PER_DEGREE
    lo = row.cast("double") * F.lit(h) - F.lit(90.0)
    hi = lo + F.lit(h)
    edge = F.when((lo <= 0) & (hi >= 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))
    width_km = F.lit(360.0 * KM_PER_DEGREE) * F.cos(F.radians(edge))
    return F.greatest(F.lit(1), F.ceil(width_km / F.lit(side_km))).cast("bigint")


def fine_cell(lat, lon, side_km: float) -> Column:
    """Cell of a grid whose cells are at most ``side_km`` on each side, so
    two points in one cell are at most ``side_km * sqrt(2)`` apart."""
    row = grid_row(lat, side_km)
    n = _fine_band_cells(row, side_km)
    col = F.pmod(F.floor((_col(lon) + F.lit(180.0)) / F.lit(360.0) * n).cast("bigint"), n)
    return F.struct(row.alias("row"), col.alias("col"))


def fine_cell_neighbours(lat, lon, side_km: float, reach_km: float) -> Column:
    """Cells of the ``fine_cell`` grid other than the point's own that may
    hold a point within ``reach_km`` of it."""
    lat, lon = _col(lat), _col(lon)
    h = side_km / KM_PER_DEGREE
    k = int(math.ceil(reach_km / side_km))
    home = grid_row(lat, side_km)
    own = fine_cell(lat, lon, side_km)
    reach = F.least(F.abs(lat) + F.lit(reach_km / KM_PER_DEGREE), F.lit(90.0))
    cosr = F.cos(F.radians(reach))
    half = F.when(cosr < F.lit(1e-9), F.lit(180.0)).otherwise(
        F.least(F.lit(180.0), F.degrees(F.lit(reach_km / EARTH_RADIUS_KM) / cosr)))

    def band(offset: int) -> Column:
        r = home + F.lit(offset)
        n = _fine_band_cells(r, side_km)
        first = F.floor((lon - half + F.lit(180.0)) / F.lit(360.0) * n).cast("bigint")
        last = F.floor((lon + half + F.lit(180.0)) / F.lit(360.0) * n).cast("bigint")
        last = F.least(last, first + n - F.lit(1))
        cols = F.array_distinct(F.transform(F.sequence(first, last), lambda c: F.pmod(c, n)))
        return F.transform(cols, lambda c: F.struct(r.alias("row"), c.alias("col")))

    cells = F.array_distinct(F.concat(*[band(o) for o in range(-k, k + 1)]))
    # The outer bands are often out of reach; a little slack keeps points right at the border.
    rows = [grid_row(lat + F.lit(sign * reach_km * (1 + 1e-9) / KM_PER_DEGREE), side_km) for sign in (-1, 1)]
    return F.filter(cells, lambda c: c["row"].between(*rows) & ~((c["row"] == own["row"]) & (c["col"] == own["col"])))
