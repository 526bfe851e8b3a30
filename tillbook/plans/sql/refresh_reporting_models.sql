-- uses: build_reporting_models
FROM build_reporting_models
