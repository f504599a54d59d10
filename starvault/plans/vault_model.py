"""The vault's tables: eight hubs, seven links and ten satellites, as loader specs.

Names follow ``<entity>_hk`` for hash keys; every table also has ``load_dt`` and
``source``. The invoice-line satellite hangs on the invoice-track link with the line id
as a sub-key, so two lines for one track on one invoice are both kept. The
playlist-track satellite's only attribute has no source column and stays NULL.
"""

from __future__ import annotations

from starvault.plans.vault import HubSpec, LinkSpec, SatSpec
from starvault.schemas import CUSTOMER_ATTRIBUTES

HUBS: list[HubSpec] = [
    HubSpec("hub_artist", "artist", "artist_id", "artist_hk"),
    HubSpec("hub_album", "album", "album_id", "album_hk"),
    HubSpec("hub_track", "track", "track_id", "track_hk"),
    HubSpec("hub_genre", "genre", "genre_id", "genre_hk"),
    HubSpec("hub_playlist", "playlist", "playlist_id", "playlist_hk"),
    HubSpec("hub_employee", "employee", "employee_id", "employee_hk"),
    HubSpec("hub_customer", "store_customer", "customer_id", "customer_hk"),
    HubSpec("hub_invoice", "invoice", "invoice_id", "invoice_hk"),
]

LINKS: list[LinkSpec] = [
    LinkSpec("link_artist_album", "album", "artist_album_hk", (("artist_id", "artist_hk"), ("album_id", "album_hk"))),
    LinkSpec("link_album_track", "track", "album_track_hk", (("album_id", "album_hk"), ("track_id", "track_hk"))),
    LinkSpec("link_genre_track", "track", "genre_track_hk", (("genre_id", "genre_hk"), ("track_id", "track_hk"))),
    LinkSpec(
        "link_playlist_track", "playlist_track", "playlist_track_hk",
        (("playlist_id", "playlist_hk"), ("track_id", "track_hk")),
    ),
    LinkSpec(
        "link_invoice_track", "invoice_line", "invoice_track_hk",
        (("invoice_id", "invoice_hk"), ("track_id", "track_hk")),
    ),
    LinkSpec(
        "link_employee_customer", "store_customer", "employee_customer_hk",
        (("support_rep_id", "employee_hk"), ("customer_id", "customer_hk")),
    ),
    LinkSpec(
        "link_customer_invoice", "invoice", "customer_invoice_hk",
        (("customer_id", "customer_hk"), ("invoice_id", "invoice_hk")),
    ),
]

EMPLOYEE_ATTRIBUTES = (
    "last_name", "first_name", "title", "reports_to", "birth_date", "hire_date", "address", "city",
    "state", "country", "postal_code", "phone", "fax", "email",
)

SATELLITES: list[SatSpec] = [
    SatSpec("sat_artist", "artist", "artist_hk", ("artist_id",), ("name",)),
    SatSpec("sat_album", "album", "album_hk", ("album_id",), ("title",)),
    SatSpec(
        "sat_track", "track", "track_hk", ("track_id",),
        ("name", "composer", "milliseconds", "bytes", "unit_price"),
    ),
    SatSpec("sat_genre", "genre", "genre_hk", ("genre_id",), ("name",)),
    SatSpec("sat_playlist", "playlist", "playlist_hk", ("playlist_id",), ("name",)),
    SatSpec("sat_employee", "employee", "employee_hk", ("employee_id",), EMPLOYEE_ATTRIBUTES),
    SatSpec("sat_customer", "store_customer", "customer_hk", ("customer_id",), tuple(CUSTOMER_ATTRIBUTES)),
    SatSpec(
        "sat_invoice", "invoice", "invoice_hk", ("invoice_id",),
        ("invoice_date", "billing_address", "billing_city", "billing_state", "billing_country",
         "billing_postal_code", "total"),
    ),
    SatSpec(
        "sat_invoice_line", "invoice_line", "invoice_track_hk", ("invoice_id", "track_id"),
        ("unit_price", "quantity"), sub_key="invoice_line_id",
    ),
    SatSpec(
        "sat_playlist_track", "playlist_track", "playlist_track_hk", ("playlist_id", "track_id"),
        (), empty_attributes=(("relationship_payload", "string"),),
    ),
]

HUB_BY_NAME = {h.name: h for h in HUBS}
LINK_BY_NAME = {lk.name: lk for lk in LINKS}
SAT_BY_NAME = {s.name: s for s in SATELLITES}
VAULT_TARGETS = [h.name for h in HUBS] + [lk.name for lk in LINKS] + [s.name for s in SATELLITES]


def source_of(target: str) -> str:
    for group in (HUB_BY_NAME, LINK_BY_NAME, SAT_BY_NAME):
        if target in group:
            return group[target].source
    raise KeyError(target)
