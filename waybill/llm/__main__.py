"""Entry point for ``python -m waybill.llm``."""

from waybill.llm.cli import main

if __name__ == "__main__":
    main()
