"""A synthetic dataset small enough to verify cleaning and loading results by hand."""

from pathlib import Path

_FILES = {
    "customers": """CustomerID,Segment,Country,Region
        1,Retail,USA,apac
        2,Wholesale,Japan,NA
        3,Distributor,Canada,north america
        4,Retail,,Asia Pacific
        1,Wholesale,Japan,APAC""",
    "products": """ProductID,Category,BasePrice
        1,Food,10.00
        2,Electronics,199.99
        3,Industrial,25.50""",
    "suppliers": """SupplierID,ProductID,Country,LeadTimeDays
        1,1,China,10.0
        2,1,USA,
        3,2,Vietnam,20.0""",
    "warehouses": """WarehouseID,WarehouseName,Region
        1,Warehouse_1,APAC
        2,Warehouse_2,North America""",
    "orders": """OrderID,OrderDate,CustomerID,ProductID,Quantity,UnitPrice
        1,2023-01-01,1,1,2,9.50
        2,2023-02-27,2,2,3,
        3,2024-02-27,3,3,1,26.00
        4,2024-12-31,4,1,4,10.25
        5,2024-06-01,99,1,1,10.00
        6,2024-06-02,1,99,2,""",
    "shipments": """ShipmentID,OrderID,WarehouseID,ShipDate,DeliveryDate,Carrier
        1,1,1,2023-01-02,2023-01-09,DHL
        2,1,1,2023-01-02,2023-01-10,UPS
        3,2,2,2023-02-28,2023-03-12,FedEx
        4,2,2,2023-02-28,2023-03-13,FedEx
        5,3,1,,,Maersk
        6,4,2,2025-01-02,2024-12-31,DHL
        7,5,1,2024-06-02,2024-06-05,UPS
        8,77,1,,,UPS""",
    "inventory": """WarehouseID,ProductID,StockLevel,ReorderPoint,InventoryDate
        1,1,100,50,2024-01-31 13:14:15
        1,2,-5,60,2024-01-31 00:00:01
        2,1,40,40,2024-02-29 23:59:59
        2,3,70,80,2024-03-01 08:00:00
        2,2,30,20,2026-01-01 09:00:00""",
}


def write_example(folder: Path) -> str:
    """Write the seven raw CSV files."""
    for name, text in _FILES.items():
        lines = (f"{line.strip()}\n" for line in text.splitlines())
        (folder / f"raw_{name}.csv").write_text("".join(lines))
    return str(folder)
