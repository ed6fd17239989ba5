from hiremart.cli import main

raise SystemExit(main())
