"""Radiotap and IEEE 802.11 header fields as column expressions.

Bytes count from 1.  A captured packet starts with a radiotap header whose
length ``h`` is the little-endian 16-bit value of bytes 3-4; the 802.11 frame
starts at byte ``h + 1``.  Its first byte holds the frame type (bits 2-3) and
subtype (bits 4-7).  The source address is 802.11 bytes 11-16.  After the
24-byte management header, a probe request carries information elements:
byte 25 is the first element's id, byte 26 its length, and the value follows
(the network name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.timing import col_of

HEADER_802_11 = 24
MGMT_TYPE, PROBE_REQUEST_SUBTYPE = 0, 4


def byte_at(packet, pos) -> Column:
    """Unsigned value of the byte at 1-based ``pos`` (a Column); null past the end."""
    p = col_of(packet)
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    return F.when(F.octet_length(p) >= pos,
                  F.conv(F.hex(F.substr(p, pos, F.lit(1))), 16, 10).cast("int"))


def radiotap_length(packet) -> Column:
    return byte_at(packet, 3) + byte_at(packet, 4) * F.lit(256)


def frame_fields(packet) -> dict[str, Column]:
    """Columns describing one captured packet.

    ``damaged`` is true when the packet is null, shorter than 4 bytes or than
    the radiotap header plus the 24-byte 802.11 header, or when it is a probe
    request whose first element is cut short.  ``frame_type`` and
    ``frame_subtype`` are null for damaged packets.  ``mac`` and ``ssid`` are
    meaningful for undamaged probe requests only; ``ssid`` is null when no
    element follows the header and empty for a zero-length name.
    """
    p = col_of(packet)
    size = F.octet_length(p)
    h = radiotap_length(p)
    header_ok = p.isNotNull() & (size >= 4) & (size >= h + HEADER_802_11)
    fc = byte_at(p, h + 1)
    ftype = F.shiftright(fc, 2).bitwiseAND(3)
    fsub = F.shiftright(fc, 4).bitwiseAND(15)
    is_probe = (ftype == MGMT_TYPE) & (fsub == PROBE_REQUEST_SUBTYPE)
    after = size - (h + HEADER_802_11)          # bytes after the 802.11 header
    elem_len = byte_at(p, h + 26)
    element_cut = (after == 1) | ((after >= 2) & (after - 2 < elem_len))
    damaged = ~F.coalesce(header_ok, F.lit(False)) | (is_probe & element_cut)
    ssid = F.when(after >= 2, F.substr(p, h + 27, elem_len))
    return {
        "damaged": damaged,
        "frame_type": F.when(~damaged, ftype).cast("int"),
        "frame_subtype": F.when(~damaged, fsub).cast("int"),
        "is_probe_request": ~damaged & is_probe,
        "mac": F.lower(F.hex(F.substr(p, h + 11, F.lit(6)))),
        "ssid": ssid,
        "damage_reason": F.when(p.isNull(), F.lit("null_packet"))
        .when(size < 4, F.lit("too_short"))
        .when(size < h + HEADER_802_11, F.lit("truncated_header"))
        .when(is_probe & element_cut, F.lit("truncated_element")),
    }


FIELDS = ("damaged", "frame_type", "frame_subtype", "is_probe_request", "mac", "ssid", "damage_reason")


def with_frame_fields(frames: DataFrame, packet: str = "packet") -> DataFrame:
    """Add the columns of ``frame_fields`` to ``frames``, computed in stages.

    The radiotap length and the header bytes are computed once each and then
    referenced, instead of being repeated inside every later expression;
    Catalyst keeps the stages apart because the shared values are not cheap.
    The fields are finally emitted through a one-element ``inline``: a filter
    on them (such as "is a probe request") then runs on the computed values.
    Without it the optimizer pushes the filter below the stages and inlines
    every byte read into the filter condition, which is four times slower.
    """
    p = F.col(packet)
    staged = frames.withColumns({"_size": F.octet_length(p), "_h": radiotap_length(p)})
    h, size = F.col("_h"), F.col("_size")
    staged = staged.withColumns({
        "_header_ok": F.coalesce(p.isNotNull() & (size >= 4) & (size >= h + HEADER_802_11), F.lit(False)),
        "_fc": byte_at(p, h + 1),
        "_after": size - (h + HEADER_802_11),
        "_elem_len": byte_at(p, h + 26),
    })
    fc, after, elem_len = F.col("_fc"), F.col("_after"), F.col("_elem_len")
    staged = staged.withColumns({
        "_ftype": F.shiftright(fc, 2).bitwiseAND(3),
        "_fsub": F.shiftright(fc, 4).bitwiseAND(15),
        "_cut": (after == 1) | ((after >= 2) & (after - 2 < elem_len)),
    })
    is_probe = (F.col("_ftype") == MGMT_TYPE) & (F.col("_fsub") == PROBE_REQUEST_SUBTYPE)
    staged = staged.withColumns({"damaged": ~F.col("_header_ok") | (is_probe & F.col("_cut")),
                                 "_is_probe": is_probe})
    damaged = F.col("damaged")
    out = staged.withColumns({
        "frame_type": F.when(~damaged, F.col("_ftype")).cast("int"),
        "frame_subtype": F.when(~damaged, F.col("_fsub")).cast("int"),
        "is_probe_request": ~damaged & F.col("_is_probe"),
        "mac": F.lower(F.hex(F.substr(p, h + 11, F.lit(6)))),
        "ssid": F.when(after >= 2, F.substr(p, h + 27, elem_len)),
        "damage_reason": F.when(p.isNull(), F.lit("null_packet"))
        .when(size < 4, F.lit("too_short"))
        .when(size < h + HEADER_802_11, F.lit("truncated_header"))
        .when(F.col("_is_probe") & F.col("_cut"), F.lit("truncated_element")),
    })
    fields = F.struct(*[F.col(f) for f in FIELDS])
    return out.select(*frames.columns, F.inline(F.array(fields)))
