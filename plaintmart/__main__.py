import sys

from plaintmart.cli import main

sys.exit(main())
