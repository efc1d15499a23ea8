import sys

from starcheck.cli import main

sys.exit(main())
