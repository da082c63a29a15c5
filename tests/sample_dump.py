"""A synthetic dump with one example of each edge case, and the hand-computed tables expected from loading it."""

from datetime import date
from pathlib import Path

RIVERS = "000000001X"
HANDBOOK = "0000000002"
UNRANKED = "0000000003"
PLAYER = "0000000004"

PREAMBLE = "# preamble, ignored\nTotal items: 6\n\n"

RECORDS = """\
Id:   0
ASIN: 0000000000
  discontinued product

Id:   10
ASIN: 000000001X
  title: Rivers: A "Short", Wet History
  group: Book
  salesrank: 500
  similar: 6  0000000002  0000000002  0000000003  0000000004  0000000000  9999999999
  categories: 4
   |Books[1]|Nature[2]|Rivers[3]
   |Books[1]|Nature[2]|General[4]
   |Books[1]|Nature[2]|General[4]
   |Books[1]|Maps[8]
  reviews: total: 99  downloaded: 98  avg rating: 1
    2001-7-4  customer: C1  rating: 5  votes:  10  helpful:   9
    2001-7-4  anylabel: C2  rating: 5  votes:   0  helpful:   0
    2001-7-4  customer: C3  rating: 2  votes:   4  helpful:   1
    2002-11-30  customer: C1  rating: 4  votes:   3  helpful:   3

Id:   20
ASIN: 0000000002
  title: The discontinued product handbook
  group: Book
  salesrank: 0
  similar: 0
   |Books[1]|Outdoors[2]|Smith, J. [ed.][5]
   |[9]|Deals[6]|General[7]
    2003-1-2  customer: C1  rating: 4  votes:   2  helpful:   1

  Id:   30
ASIN: 0000000003
  title: Inédit\xa0
  group: Music
  salesrank: -1

Id:   40
ASIN: 0000000002
  title: Second copy
  group: DVD
  salesrank: 7
    2004-5-6  customer: C4  rating: 1  votes:   1  helpful:   1
Id:   50
ASIN: 0000000004
  title: Overwritten
  title: Player Id: One
  group: Video Games
  salesrank: 20
  similar: 1  000000001X
"""

EXPECTED_TABLES = {
    "product": [
        (1, RIVERS, 'Rivers: A "Short", Wet History', "Book", 500, 4, 4, 1, 4.0),
        (2, HANDBOOK, "The discontinued product handbook", "Book", 0, 2, 1, 0, 4.0),
        (3, UNRANKED, "Inédit", "Music", None, 0, 0, 0, None),
        (5, PLAYER, "Player Id: One", "Video Games", 20, 0, 0, 0, None),
    ],
    "review": [
        (1, RIVERS, "C1", date(2001, 7, 4), 5, 10, 9),
        (2, RIVERS, "C2", date(2001, 7, 4), 5, 0, 0),
        (3, RIVERS, "C3", date(2001, 7, 4), 2, 4, 1),
        (4, RIVERS, "C1", date(2002, 11, 30), 4, 3, 3),
        (5, HANDBOOK, "C1", date(2003, 1, 2), 4, 2, 1),
        (6, HANDBOOK, "C4", date(2004, 5, 6), 1, 1, 1),
    ],
    "category": [
        (1, "Books", None),
        (2, "Nature", 1),
        (3, "Rivers", 2),
        (4, "General", 2),
        (5, "Smith, J. [ed.]", 2),
        (6, "Deals", 5),
        (7, "General", 6),
        (8, "Maps", 1),
    ],
    "product_category": [
        (HANDBOOK, 5),
        (HANDBOOK, 7),
        (RIVERS, 3),
        (RIVERS, 4),
        (RIVERS, 8),
    ],
    "product_similar": [
        (PLAYER, RIVERS),
        (RIVERS, HANDBOOK),
        (RIVERS, UNRANKED),
        (RIVERS, PLAYER),
    ],
}


def record(asin: str, *lines: str, title: str = "Title") -> str:
    """Build a dump record that is valid unless one of the extra ``lines`` makes it invalid."""
    return "\n".join(
        ["Id: 1", f"ASIN: {asin}", f"title: {title}", "group: Book", *lines, ""]
    )


def review_line(customer_id: str) -> str:
    return f"2020-1-2 customer: {customer_id} rating: 4 votes: 2 helpful: 1"


def write_dump(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("latin-1"))
    return str(folder)
