from tourlake.cli import main

raise SystemExit(main())
