"""A small synthetic order-entry dataset covering edge cases and data skew."""

import random
from datetime import datetime, timedelta

from tests.rows import account, header, line, rows_from_tuples, person, product, store

LONG_ORDER = 100


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    headers, lines = _skewed_orders(rng)
    lines += _edge_case_lines()
    rng.shuffle(lines)
    return {
        "sales_order_header": headers + _edge_case_headers(),
        "sales_order_detail": lines,
        **_party_tables(),
        **_product_tables(),
        "orders": rows_from_tuples(
            "orders",
            ("1995-12-31 23:59:59.999999",),
            ("1996-01-01",),
            ("1996-12-31 23:59:59.999999",),
            (None,),
        ),
    }


def _edge_case_headers() -> list[dict]:
    return [
        header(
            1,
            "2011-01-01",
            ship_date="2011-01-01 23:59",
            freight="0.0001",
            sales_person_id=1,
        ),
        header(
            2,
            "2017-12-31",
            ship_date="2018-01-01 00:01",
            freight="-10",
            online_order_flag=False,
        ),
        header(3, "2010-12-31"),
        header(4, "2018-01-01"),
        header(5, "2014-03-05 00:00:00.000001"),
        header(
            6,
            "2011-12-30",
            ship_date="2011-12-29",
            online_order_flag=None,
            freight="100",
        ),
        header(
            7,
            "2012-02-29",
            territory_id=None,
            customer_id=999,
            ship_method_id=9,
            freight="0.0005",
        ),
        header(
            8,
            "2012-12-31",
            territory_id=77,
            sales_person_id=99,
            modified_date="2017-01-01",
        ),
        header(9, "2016-01-01", order_comment=""),
        header(10, "2014-12-31", order_comment="NULL", freight="99999999999.9999"),
        header(11, "2015-01-01", customer_id=50),
        header(12, "2015-04-01", customer_id=50, modified_date="2017-06-01"),
        header(13, "2015-06-30", customer_id=50),
        header(14, "2015-09-29", customer_id=50),
        header(
            -15,
            "2013-07-01",
            customer_id=-3,
            sales_person_id=5,
            online_order_flag=False,
        ),
        header(
            2**62,
            "2013-07-01",
            customer_id=2**62,
            sales_person_id=6,
            online_order_flag=False,
        ),
    ]


def _edge_case_lines() -> list[dict]:
    return [
        line(1, 1, price="0.4999", rate="0.9999"),
        line(1, 2, price="0.0005", rate="0.5"),
        line(1, 3, qty=-1, price="0.0005", rate="0.5", modified_date="2017-01-01"),
        line(2, 4, qty=3, price="19.9999", rate="0.15", special_offer_id=2),
        line(2, 5, qty=4, rate="5", special_offer_id=555),
        *(line(order_id, order_id + 3, product=2) for order_id in (3, 4, 5)),
        *[line(6, 9, qty=0, price="0")] * 3,
        line(7, 10, product=404, line_total="10.000100"),
        line(7, 11, product=404, line_total="10.000101"),
        line(
            8,
            12,
            price="0.0001",
            rate="0.0001",
            line_total="0.000200",
            modified_date="2015-12-31 23:59:59.999999",
        ),
        line(
            10,
            13,
            qty=7,
            price="98765432109.8765",
            rate="0.0123",
            modified_date="2016-01-01",
        ),
        line(10, 14, qty=2**31 - 1, rate="-0.1"),
        line(404, 15, modified_date="2011-12-30 12:00"),
        line(-15, -16, product=-1),
        line(2**62, 2**62, product=2**62),
    ]


def _skewed_orders(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate headers and lines skewed toward one customer, one order, one product and one duplicated line."""

    def random_modified_date(order_date: datetime) -> datetime:
        return order_date + timedelta(
            days=rng.choice([0, 0, 0, -2, 40, 400]), hours=rng.randrange(24)
        )

    headers, lines = [], []
    for order_id in range(LONG_ORDER, LONG_ORDER + 120):
        order_date = datetime(2011, 1, 1) + timedelta(days=rng.randrange(2557))
        is_retail = rng.random() < 0.4
        headers.append(
            header(
                order_id,
                order_date.isoformat(),
                ship_date=rng.choice(
                    [
                        None,
                        *(
                            order_date + timedelta(hours=hours)
                            for hours in (-5, 5, 50, 900)
                        ),
                    ]
                ),
                online_order_flag=not is_retail,
                customer_id=rng.choice([1, rng.randrange(1, 14), rng.randrange(1, 14)]),
                sales_person_id=rng.randrange(1, 5) if is_retail else None,
                territory_id=rng.randrange(1, 6),
                ship_method_id=rng.randrange(1, 3),
                freight=rng.choice([None, "10", "33.3333"]),
                modified_date=random_modified_date(order_date),
            )
        )
        for _ in range(300 if order_id == LONG_ORDER else rng.randrange(5)):
            lines.append(
                line(
                    order_id,
                    1000 + len(lines),
                    product=rng.choice([1, rng.randrange(1, 6), rng.randrange(1, 18)]),
                    qty=rng.randrange(-1, 9),
                    price=rng.choice(["0", "2.5", "10", "19.9999"]),
                    rate=rng.choice(["0", "0", "0.15", "0.3333"]),
                    special_offer_id=rng.choice([1, 1, 2]),
                    modified_date=random_modified_date(order_date),
                )
            )
    return headers, lines + [lines[5]] * 200 + [lines[-1]] * 40


def _party_tables() -> dict[str, list[dict]]:
    first_names = [
        "Anna",
        " anna ",
        "ANA",
        "Anne",
        "Hanna",
        "Nana",
        "An",
        "Anné",
        "Anné",
        "Ann\U0001f600",
    ]
    return {
        "person": [
            person(1, "Ada", "Ng"),
            person(2, "Bo", "Li", "SC"),
            person(3, None, "Oz"),
            person(5, "", " "),
            person(6, None, None, "SP"),
            *(person(20 + i, name, "Berg") for i, name in enumerate(first_names)),
            person(40, "A", "ЖУК"),
            person(41, "b", "жук "),
            person(42, "x" * 64, "Long"),
            person(43, "x" * 63, "Long"),
            person(44, "x" * 40 + "y" + "x" * 24, "Long"),
        ],
        "store": [
            store(1, ""),
            store(10, "Cog Shop"),
            store(11, None),
            store(12, "Cog Shop"),
        ],
        "sales_person": rows_from_tuples(
            "sales_person", (1,), (2,), (3,), (4,), (5,), (6,)
        ),
        "sales_customer": [
            account(1, 1, territory_id=1),
            account(2, None, 10, territory_id=2, modified_date="2016-05-01"),
            account(3, 2, 10, territory_id=3, modified_date="2017-05-01"),
            account(4, 1, 99, territory_id=4),
            account(5, 1, 11, territory_id=5),
            account(6, 3),
            account(7),
            account(8, 2, 12),
            account(9, 404, 1),
            account(10),
            account(11, 10),
        ],
    }


def _product_tables() -> dict[str, list[dict]]:
    return {
        "product": [
            *(product(product_id, 1 + product_id % 3) for product_id in range(1, 15)),
            product(15, None),
            product(16, 404),
            product(17, 4),
            product(18, 1, name="", modified_date="2017-02-01"),
        ],
        "product_subcategory": rows_from_tuples(
            "product_subcategory",
            (1, 1, "Pots"),
            (2, 1, "Pans"),
            (3, 2, "Pots"),
            (4, 77, "Strays"),
            (5, 2, "Idle"),
        ),
        "product_category": rows_from_tuples(
            "product_category",
            (1, "Kitchen", "Cookware"),
            (2, "Garden", ""),
            (3, "New", None),
        ),
        "sales_territory": rows_from_tuples(
            "sales_territory",
            (1, "West", "US", "A"),
            (2, "Isles", "GB", "B"),
            (3, "Padded", "GB ", "B"),
            (4, "Lower", "us", "A"),
            (5, "Nowhere", None, "C"),
            (6, "Quiet", "FR", "B"),
        ),
        "ship_method": rows_from_tuples(
            "ship_method", (1, "Van"), (2, "Van"), (3, "Unused")
        ),
        "special_offer": rows_from_tuples(
            "special_offer",
            (1, "List terms", "0", "None", "Any", "2010-01-01", "2019-01-01", 0, None),
            (
                2,
                "Long sale",
                "0.15",
                "Fair",
                "Customer",
                "2015-01-01 09:00",
                "2017-12-30 23:59:59",
                2,
                5,
            ),
            (
                3,
                "Not yet",
                "0.5",
                "Fair",
                "Customer",
                "2020-01-01",
                "2020-02-01",
                1,
                None,
            ),
        ),
    }
